"""DuckDB SQL stating what the film statistics return, over the raw sheet tables as views.

The common table ``f`` is the cleaned film table (the film recipe without lineage); ``v`` holds its
numeric measures in long form with null and NaN dropped.
"""

CLEANED_FILM_CTE = r"""
WITH f AS (
  SELECT DISTINCT
    regexp_replace(CASE WHEN film_id = 'NULL' THEN NULL ELSE film_id END, '[^0-9]', '', 'g') AS film_id,
    CASE WHEN title = 'NULL' THEN NULL ELSE title END AS title,
    CASE WHEN description = 'NULL' THEN NULL ELSE description END AS description,
    TRY_CAST(NULLIF(regexp_replace(release_year, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS release_year,
    language_id,
    CAST(rental_duration AS DOUBLE) AS rental_duration,
    TRY_CAST(NULLIF(regexp_replace(rental_rate, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS rental_rate,
    TRY_CAST(NULLIF(regexp_replace(length, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS length,
    TRY_CAST(NULLIF(regexp_replace(replacement_cost, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS replacement_cost,
    CASE WHEN isnan(num_voted_users) THEN NULL ELSE num_voted_users END AS num_voted_users,
    CASE WHEN rating = 'NULL' THEN NULL ELSE rating END AS rating,
    CASE WHEN special_features = 'NULL' THEN NULL ELSE special_features END AS special_features,
    last_update,
    workbook
  FROM film_sheet
),
v AS (
  SELECT * FROM (
    SELECT film_id, 'release_year' AS column_name, release_year AS value FROM f
    UNION ALL SELECT film_id, 'language_id', CAST(language_id AS DOUBLE) FROM f
    UNION ALL SELECT film_id, 'rental_duration', rental_duration FROM f
    UNION ALL SELECT film_id, 'rental_rate', rental_rate FROM f
    UNION ALL SELECT film_id, 'length', length FROM f
    UNION ALL SELECT film_id, 'replacement_cost', replacement_cost FROM f
    UNION ALL SELECT film_id, 'num_voted_users', num_voted_users FROM f
  ) WHERE value IS NOT NULL AND NOT isnan(value)
)
"""

# Fifteen equal-width bins per measure, empty bins included.
FILM_HISTOGRAM_SQL = CLEANED_FILM_CTE + r"""
, b AS (
  SELECT column_name,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY column_name
),
c AS (
  SELECT v.column_name, least(floor((value - lo) / (hi - lo) * 15) + 1, 15) AS bin, count(*) AS n
  FROM v JOIN b USING (column_name) GROUP BY ALL
)
SELECT b.column_name, CAST(g.i AS INTEGER) AS bin,
       lo + (g.i - 1) * (hi - lo) / 15 AS bin_lo, lo + g.i * (hi - lo) / 15 AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM b CROSS JOIN range(1, 16) g(i)
LEFT JOIN c ON c.column_name = b.column_name AND c.bin = g.i
"""

# Box-plot statistics with linearly interpolated quartiles.
FILM_BOX_STATS_SQL = CLEANED_FILM_CTE + r"""
, q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY column_name
),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT fe.column_name, q1, median, q3,
       min(value) FILTER (WHERE value >= lo) AS whisker_lo,
       max(value) FILTER (WHERE value <= hi) AS whisker_hi,
       CAST(count(*) FILTER (WHERE value < lo OR value > hi) AS BIGINT) AS n_outliers
FROM fe JOIN v USING (column_name)
GROUP BY fe.column_name, q1, median, q3
"""

# Values beyond the box-plot fences, with their film id.
FILM_OUTLIERS_SQL = CLEANED_FILM_CTE + r"""
, q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY column_name
)
SELECT v.film_id, v.column_name, v.value
FROM v JOIN q USING (column_name)
WHERE v.value < q1 - 1.5 * (q3 - q1) OR v.value > q3 + 1.5 * (q3 - q1)
"""

# Pearson correlation of every ordered pair of measures over rows where both are present.
FILM_CORRELATIONS_SQL = r"""
WITH f0 AS (
  SELECT DISTINCT
    regexp_replace(CASE WHEN film_id = 'NULL' THEN NULL ELSE film_id END, '[^0-9]', '', 'g') AS film_id,
    CASE WHEN title = 'NULL' THEN NULL ELSE title END AS title,
    CASE WHEN description = 'NULL' THEN NULL ELSE description END AS description,
    TRY_CAST(NULLIF(regexp_replace(release_year, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS release_year,
    language_id,
    CAST(rental_duration AS DOUBLE) AS rental_duration,
    TRY_CAST(NULLIF(regexp_replace(rental_rate, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS rental_rate,
    TRY_CAST(NULLIF(regexp_replace(length, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS length,
    TRY_CAST(NULLIF(regexp_replace(replacement_cost, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS replacement_cost,
    CASE WHEN isnan(num_voted_users) THEN NULL ELSE num_voted_users END AS num_voted_users,
    CASE WHEN rating = 'NULL' THEN NULL ELSE rating END AS rating,
    CASE WHEN special_features = 'NULL' THEN NULL ELSE special_features END AS special_features,
    last_update,
    workbook
  FROM film_sheet
),
f AS (SELECT row_number() OVER () AS rid, * FROM f0),
v AS (
  SELECT * FROM (
    SELECT rid, 'release_year' AS column_name, release_year AS value FROM f
    UNION ALL SELECT rid, 'language_id', CAST(language_id AS DOUBLE) FROM f
    UNION ALL SELECT rid, 'rental_duration', rental_duration FROM f
    UNION ALL SELECT rid, 'rental_rate', rental_rate FROM f
    UNION ALL SELECT rid, 'length', length FROM f
    UNION ALL SELECT rid, 'replacement_cost', replacement_cost FROM f
    UNION ALL SELECT rid, 'num_voted_users', num_voted_users FROM f
  ) WHERE value IS NOT NULL AND NOT isnan(value)
),
names AS (SELECT DISTINCT column_name FROM (VALUES ('release_year'), ('language_id'), ('rental_duration'),
          ('rental_rate'), ('length'), ('replacement_cost'), ('num_voted_users')) t(column_name)),
p AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
  FROM v a JOIN v b USING (rid)
),
s AS (
  SELECT column_a, column_b, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, corr(y, x) AS r
  FROM p GROUP BY column_a, column_b
)
SELECT na.column_name AS column_a, nb.column_name AS column_b, CAST(coalesce(s.n, 0) AS BIGINT) AS n,
       CASE WHEN s.n IS NULL OR s.n < 2 OR s.vx = 0 OR s.vy = 0 THEN NULL
            WHEN na.column_name = nb.column_name THEN 1.0
            ELSE s.r END AS pearson_r
FROM names na CROSS JOIN names nb
LEFT JOIN s ON s.column_a = na.column_name AND s.column_b = nb.column_name
"""

# Joint distribution of vote count and rating.
VOTES_BY_RATING_SQL = CLEANED_FILM_CTE + r"""
SELECT num_voted_users, rating, count(*) AS n
FROM f WHERE num_voted_users IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
"""

# Film ids with several distinct cleaned rows.
CONFLICTING_FILM_IDS_SQL = CLEANED_FILM_CTE + r"""
SELECT film_id, count(*) AS n_rows, count(DISTINCT title) AS n_titles
FROM f WHERE film_id IS NOT NULL
GROUP BY film_id HAVING count(*) >= 2
"""

# The numeric measures of the cleaned films.
FILM_MEASURES_SQL = CLEANED_FILM_CTE + r"""
SELECT release_year, language_id, rental_duration, rental_rate, length, replacement_cost, num_voted_users FROM f
"""
