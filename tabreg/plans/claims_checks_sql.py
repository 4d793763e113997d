"""Reference SQL (DuckDB dialect) for the closed-form checks of ``claims_checks``.

Elastic net with intercept and standardized features, lambda = 0.001:
one feature (alpha 0.001) has slope sign(z) * max(|z| - lambda*alpha, 0) /
(sx * (1 + lambda*(1-alpha)/sy)) with z = covar_pop(x, y) / sx; ridge (alpha 0)
on two features solves (C + (lambda/sy) diag(C)) b = covar_pop(X, y). Two boosted
stumps predict the group means m of the better split, plus 0.1 times the group
means of 2(y - m) under the split that is best for those residuals.
"""

LINEAR_ONE_FEATURE_SQL = """
WITH r AS (SELECT loss AS y, cont7 AS x FROM claims_labeled
           WHERE loss IS NOT NULL AND cont7 IS NOT NULL AND cont7::VARCHAR NOT IN ('nan', '-nan')),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
             covar_pop(x, y) AS cxy FROM r),
s AS (SELECT *, sign(cxy / sx) * greatest(abs(cxy / sx) - 0.001 * 0.001, 0)
                / (sx * (1 + 0.001 * (1 - 0.001) / sy)) AS slope FROM m)
SELECT n AS rows, slope, my - mx * slope AS intercept FROM s
"""

RIDGE_TWO_FEATURES_SQL = """
WITH r AS (SELECT loss AS y, cont2 AS a, cont7 AS b FROM claims_labeled
           WHERE loss IS NOT NULL AND cont2 IS NOT NULL AND cont7 IS NOT NULL
             AND cont2::VARCHAR NOT IN ('nan', '-nan') AND cont7::VARCHAR NOT IN ('nan', '-nan')),
m AS (SELECT avg(y) AS my, avg(a) AS ma, avg(b) AS mb, var_pop(a) AS caa, var_pop(b) AS cbb,
             covar_pop(a, b) AS cab, covar_pop(a, y) AS cay, covar_pop(b, y) AS cby,
             stddev_pop(y) AS sy FROM r),
k AS (SELECT *, caa * (1 + 0.001 / sy) AS a11, cbb * (1 + 0.001 / sy) AS a22 FROM m),
c AS (SELECT *, (a22 * cay - cab * cby) / (a11 * a22 - cab * cab) AS ba,
                (a11 * cby - cab * cay) / (a11 * a22 - cab * cab) AS bb FROM k)
SELECT 'cont2' AS term, ba AS coefficient FROM c
UNION ALL SELECT 'cont7', bb FROM c
UNION ALL SELECT '(intercept)', my - ma * ba - mb * bb FROM c
"""

GBT_TWO_STUMPS_SQL = """
WITH r AS (SELECT loss AS y, cat1, cat12 FROM claims_labeled
           WHERE loss IS NOT NULL AND cat1 IS NOT NULL AND cat12 IS NOT NULL),
g1 AS (SELECT sum(n * (my - tot) * (my - tot)) AS gain FROM
         (SELECT count(*) AS n, avg(y) AS my FROM r GROUP BY cat1), (SELECT avg(y) AS tot FROM r)),
g2 AS (SELECT sum(n * (my - tot) * (my - tot)) AS gain FROM
         (SELECT count(*) AS n, avg(y) AS my FROM r GROUP BY cat12), (SELECT avg(y) AS tot FROM r)),
t1 AS (SELECT *, CASE WHEN (SELECT gain FROM g1) >= (SELECT gain FROM g2)
                      THEN avg(y) OVER (PARTITION BY cat1) ELSE avg(y) OVER (PARTITION BY cat12) END AS m FROM r),
res AS (SELECT *, 2 * (y - m) AS e FROM t1),
h1 AS (SELECT sum(n * (me - tot) * (me - tot)) AS gain FROM
         (SELECT count(*) AS n, avg(e) AS me FROM res GROUP BY cat1), (SELECT avg(e) AS tot FROM res)),
h2 AS (SELECT sum(n * (me - tot) * (me - tot)) AS gain FROM
         (SELECT count(*) AS n, avg(e) AS me FROM res GROUP BY cat12), (SELECT avg(e) AS tot FROM res)),
t2 AS (SELECT *, CASE WHEN (SELECT gain FROM h1) >= (SELECT gain FROM h2)
                      THEN avg(e) OVER (PARTITION BY cat1) ELSE avg(e) OVER (PARTITION BY cat12) END AS g FROM res)
SELECT cat1, cat12, count(*) AS rows, max(m + 0.1 * g) AS prediction FROM t2 GROUP BY cat1, cat12
"""

REGRESSION_METRICS_SQL = """
WITH r AS (SELECT loss AS y, 3000 + 4000 * cont2 AS p,
                  CASE WHEN id % 4 = 0 THEN 'validation' ELSE 'train' END AS split
           FROM claims_labeled WHERE loss IS NOT NULL AND cont2 IS NOT NULL)
SELECT split, count(*) AS rows, sqrt(avg((y - p) * (y - p))) AS rmse, avg((y - p) * (y - p)) AS mse,
       avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) <> 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
       var_pop(p) + (avg(p) - avg(y)) * (avg(p) - avg(y)) AS explained_variance
FROM r GROUP BY split
"""

REGRESSION_METRICS_SWAPPED_SQL = """
WITH r AS (SELECT loss AS y, 3000 + 4000 * cont2 AS p,
                  CASE WHEN id % 4 = 0 THEN 'validation' ELSE 'train' END AS split
           FROM claims_labeled WHERE loss IS NOT NULL AND cont2 IS NOT NULL)
SELECT split, count(*) AS rows, sqrt(avg((y - p) * (y - p))) AS rmse, avg((y - p) * (y - p)) AS mse,
       avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(p) <> 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(p) END AS r2,
       var_pop(y) + (avg(y) - avg(p)) * (avg(y) - avg(p)) AS explained_variance
FROM r GROUP BY split
"""
