WITH f AS (
  SELECT *, goals * 1.0 / 2.8 + sot_pct * 0.8 / 2.8 + sho_pk * 0.3 / 2.8 + assists * 0.7 / 2.8 AS performance
  FROM player_season_stats WHERE contains(pos, 'FW') AND minutes_played > 1200
)
SELECT * FROM (
  SELECT comp, row_number() OVER (PARTITION BY comp ORDER BY performance DESC NULLS LAST, rk ASC)::INTEGER AS rank,
         rk, player, squad, performance
  FROM f
) WHERE rank <= 3
