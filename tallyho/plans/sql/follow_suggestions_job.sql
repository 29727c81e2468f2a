WITH links AS (SELECT DISTINCT src, dst FROM social_follows WHERE src <> dst),
accounts AS (SELECT id, min(name) AS name FROM social_users GROUP BY id),
common AS (
    SELECT a.src AS id, b.dst AS suggested_id, count(*) AS common
    FROM links a JOIN links b ON a.dst = b.src
    WHERE a.src <> b.dst AND a.src IN (SELECT id FROM accounts) AND b.dst IN (SELECT id FROM accounts)
    GROUP BY a.src, b.dst
),
ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.id ORDER BY common DESC, suggested_id) AS rank
    FROM common c ANTI JOIN links l ON l.src = c.id AND l.dst = c.suggested_id
)
SELECT r.id, r.rank::INT AS rank, suggested_id, a.name AS suggested_name, common
FROM ranked r JOIN accounts a ON a.id = r.suggested_id
WHERE r.rank <= 10
