SELECT kpi, subject, kpi_value, job_count, business_title, min_salary, max_salary, median_salary
FROM (
    SELECT 'top_categories' AS kpi, job_category AS subject, avg_sal AS kpi_value, job_count
    FROM ${top_categories}
    UNION ALL BY NAME
    SELECT 'category_salary_distribution' AS kpi, job_category AS subject, avg_salary AS kpi_value,
           min_salary, max_salary, median_salary
    FROM ${category_salary_distribution}
    UNION ALL BY NAME
    SELECT 'education_salary_correlation' AS kpi, edu_salary_corr AS kpi_value
    FROM ${education_salary_correlation}
    UNION ALL BY NAME
    SELECT 'top_posting_per_agency' AS kpi, agency AS subject, avg_salary AS kpi_value,
           business_title
    FROM ${top_posting_per_agency}
    UNION ALL BY NAME
    SELECT 'agency_trailing_salary' AS kpi, agency AS subject, rolling_avg AS kpi_value
    FROM ${agency_trailing_salary}
    UNION ALL BY NAME
    SELECT 'top_paying_skills' AS kpi, skill AS subject, skill_val AS kpi_value
    FROM ${top_paying_skills}
)
