-- Typed demographic records: income as a 2-decimal amount.
SELECT customer_id, country, region, age_group, gender,
       CAST(household_income AS DECIMAL(10,2)) AS household_income
FROM customer_demographics
