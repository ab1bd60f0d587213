"""DuckDB reference query for class counts per split, which are independent of the random seed."""

SPLIT_COUNTS = """
WITH classes AS (
    SELECT target, count(*) AS n FROM telemetry WHERE target IS NOT NULL GROUP BY target),
first_cut AS (
    SELECT target, n, n * kept // everyone + (
               row_number() OVER (ORDER BY n * kept % everyone DESC, target)
               <= kept - sum(n * kept // everyone) OVER ())::INT AS untested
    FROM (SELECT *, sum(n) OVER () AS everyone, everyone * 4 // 5 AS kept FROM classes)),
second_cut AS (
    SELECT target, n, untested, untested * kept // everyone + (
               row_number() OVER (ORDER BY untested * kept % everyone DESC, target)
               <= kept - sum(untested * kept // everyone) OVER ())::INT AS train
    FROM (SELECT *, sum(untested) OVER () AS everyone, everyone * 3 // 4 AS kept FROM first_cut))
SELECT *, (sum(n_rows) OVER (PARTITION BY split))::BIGINT AS split_rows,
       n_rows / split_rows AS class_share
FROM (SELECT unnest(['train', 'validation', 'test']) AS split, target,
             unnest([train, untested - train, n - untested])::BIGINT AS n_rows
      FROM second_cut)
WHERE n_rows > 0"""
