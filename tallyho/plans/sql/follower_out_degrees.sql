SELECT src AS id, count(*) AS out_degree FROM social_follows GROUP BY src
