-- Reference SQL (DuckDB): least squares target ~ age + income on the training
-- side of the key-hash split of the cleaned records (closed form of the
-- two-feature normal equations), measured on the holdout.
WITH d AS (SELECT DISTINCT * FROM raw_records),
fills AS (
  SELECT CAST(trunc(avg(age)) AS INTEGER) AS age_fill,
         quantile_disc(income, 0.5) AS income_fill
  FROM d),
cat AS (
  SELECT category AS category_fill FROM d WHERE category IS NOT NULL
  GROUP BY category ORDER BY count(*) DESC, category LIMIT 1),
f AS (
  SELECT d.* REPLACE (coalesce(d.age, fills.age_fill) AS age,
                      coalesce(d.income, fills.income_fill) AS income,
                      coalesce(d.category, cat.category_fill) AS category)
  FROM d, fills, cat),
qi AS (SELECT quantile_disc(income, 0.25) AS q1, quantile_disc(income, 0.75) AS q3 FROM f),
fi AS (SELECT f.* FROM f, qi
       WHERE f.income BETWEEN qi.q1 - 1.5 * (qi.q3 - qi.q1) AND qi.q3 + 1.5 * (qi.q3 - qi.q1)),
qa AS (SELECT quantile_disc(age, 0.25) AS q1, quantile_disc(age, 0.75) AS q3 FROM fi),
fa AS (SELECT fi.* FROM fi, qa
       WHERE fi.age BETWEEN qa.q1 - 1.5 * (qa.q3 - qa.q1) AND qa.q3 + 1.5 * (qa.q3 - qa.q1)),
flagged AS (
  SELECT fa.*, ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT
               / 4294967296.0 < 0.2 AS held_out
  FROM fa WHERE target IS NOT NULL),
s AS (
  SELECT count(*) AS n, avg(age) AS ma, avg(income) AS mi, avg(target) AS mt,
         covar_pop(age, age) AS saa, covar_pop(age, income) AS sai,
         covar_pop(income, income) AS sii, covar_pop(age, target) AS sat,
         covar_pop(income, target) AS sit
  FROM flagged WHERE NOT held_out),
c AS (
  SELECT n, (sat * sii - sit * sai) / (saa * sii - sai * sai) AS b_age,
         (sit * saa - sat * sai) / (saa * sii - sai * sai) AS b_income, ma, mi, mt
  FROM s),
coef AS (SELECT n, mt - b_age * ma - b_income * mi AS intercept, b_age, b_income FROM c),
v AS (
  SELECT f.target, coef.intercept + coef.b_age * f.age + coef.b_income * f.income AS pred
  FROM flagged f, coef WHERE f.held_out)
SELECT CAST(coef.n AS BIGINT) AS train_rows,
       (SELECT count(*) FROM v) AS validation_rows,
       coef.intercept, coef.b_age AS coef_age, coef.b_income AS coef_income,
       (SELECT sqrt(avg((target - pred) * (target - pred))) FROM v) AS rmse,
       (SELECT 1 - avg((target - pred) * (target - pred)) / var_pop(target) FROM v) AS r2
FROM coef
