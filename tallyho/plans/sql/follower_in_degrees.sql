SELECT dst AS id, count(*) AS in_degree FROM social_follows GROUP BY dst
