SELECT * FROM ${top_posting_per_agency}
