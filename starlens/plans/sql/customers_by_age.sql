WITH a AS (SELECT customer_key, 2025 - year(birthdate) AS age FROM dim_customers)
SELECT CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       count(customer_key) AS total_customers
FROM a GROUP BY 1
