-- Reference SQL (DuckDB) for the training job's cleaning over raw_records:
-- distinct rows; fills (mean age truncated, lower median income, most
-- frequent category, smallest on ties); income fences, then age fences,
-- each from exact discrete quartiles of the rows still present.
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
       WHERE fi.age BETWEEN qa.q1 - 1.5 * (qa.q3 - qa.q1) AND qa.q3 + 1.5 * (qa.q3 - qa.q1))
SELECT * FROM fa
