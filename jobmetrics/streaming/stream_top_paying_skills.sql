SELECT * FROM ${top_paying_skills}
