"""Registry of jobs by name. Each takes a Spark session and its inputs, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from jobmetrics.plans.changes import activity, archive, history, merging
from jobmetrics.plans.curation import curated, labels, naming, quality
from jobmetrics.plans.education import requirements, returns
from jobmetrics.plans.ingest import (
    answers,
    deliveries,
    incremental,
    inspection,
    landing,
    losses,
)
from jobmetrics.plans.kpis import movements, report, single
from jobmetrics.plans.models import category, salary, segments, similar_skills
from jobmetrics.plans.pay import breakdowns, comparisons, distribution, trends
from jobmetrics.plans.sketches import counts, percentiles
from jobmetrics.plans.skills import combinations, demand
from jobmetrics.plans.vacancies import openings, titles
from jobmetrics.streaming import postings, updates

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        report.csv_to_kpi_report,
        report.kpi_report,
        movements.kpi_report_changes,
        single.top_categories,
        single.category_salary_distribution,
        single.education_salary_correlation,
        single.top_posting_per_agency,
        single.agency_trailing_salary,
        single.top_paying_skills,
        single.category_chart_series,
        inspection.check_export_files,
        inspection.normalize_headers,
        inspection.infer_export_types,
        landing.land_csv_exports,
        answers.csv_to_sql_answer,
        incremental.incremental_csv_load,
        losses.unreadable_export_values,
        losses.export_reconciliation,
        deliveries.export_layouts,
        deliveries.export_overlap,
        curated.clean_postings,
        curated.enrich_postings,
        curated.sql_over_postings,
        quality.rejected_postings,
        quality.cleaning_audit,
        quality.posting_column_profile,
        quality.date_format_audit,
        quality.conflicting_listings,
        naming.name_variants,
        naming.postings_by_field,
        labels.keyword_rule_labels,
        distribution.category_salary_quartiles,
        distribution.salary_histogram,
        distribution.salary_outliers,
        distribution.salary_corrections,
        distribution.salary_rank_in_category,
        breakdowns.annualized_salary_by_category,
        breakdowns.salary_by_borough,
        breakdowns.agency_category_year_totals,
        trends.agency_rolling_salary,
        trends.category_yearly_growth,
        trends.like_for_like_pay_growth,
        comparisons.title_pay_benchmark,
        comparisons.agency_pay_effects,
        requirements.education_mix_by_agency,
        requirements.education_keyword_audit,
        returns.salary_by_education,
        returns.education_correlation_by_category,
        returns.salary_by_experience,
        returns.salary_regression,
        demand.posting_skills,
        demand.top_skills_per_category,
        demand.skill_pay_premium,
        demand.skill_demand_shift,
        combinations.skill_pairs,
        combinations.skill_centrality,
        combinations.skill_association_rules,
        openings.vacancies_by_agency,
        openings.internal_external_gaps,
        openings.open_postings_by_day,
        openings.repost_runs,
        titles.title_families,
        archive.union_posting_versions,
        merging.merge_posting_updates,
        merging.refresh_category_totals,
        history.posting_version_history,
        history.listings_as_of,
        history.salary_revisions,
        activity.edited_fields,
        activity.listing_survival,
        percentiles.approx_salary_percentiles,
        counts.approx_distinct_by_agency,
        counts.approx_frequent_skills,
        salary.predict_salary,
        category.predict_job_category,
        segments.posting_segments,
        similar_skills.related_skills,
        postings.stream_enriched_postings,
        postings.stream_top_categories,
        postings.stream_top_posting_per_agency,
        postings.stream_agency_trailing_salary,
        postings.stream_top_paying_skills,
        updates.stream_weekly_updates,
        updates.stream_current_listings,
    )
}
