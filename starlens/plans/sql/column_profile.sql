SELECT * FROM (VALUES
  ('customer_key', 1::BIGINT, 'bigint', (SELECT count(*) - count(customer_key) FROM dim_customers), (SELECT count(DISTINCT customer_key) FROM dim_customers)),
  ('customer_id', 2, 'bigint', (SELECT count(*) - count(customer_id) FROM dim_customers), (SELECT count(DISTINCT customer_id) FROM dim_customers)),
  ('customer_number', 3, 'string', (SELECT count(*) - count(customer_number) FROM dim_customers), (SELECT count(DISTINCT customer_number) FROM dim_customers)),
  ('first_name', 4, 'string', (SELECT count(*) - count(first_name) FROM dim_customers), (SELECT count(DISTINCT first_name) FROM dim_customers)),
  ('last_name', 5, 'string', (SELECT count(*) - count(last_name) FROM dim_customers), (SELECT count(DISTINCT last_name) FROM dim_customers)),
  ('country', 6, 'string', (SELECT count(*) - count(country) FROM dim_customers), (SELECT count(DISTINCT country) FROM dim_customers)),
  ('gender', 7, 'string', (SELECT count(*) - count(gender) FROM dim_customers), (SELECT count(DISTINCT gender) FROM dim_customers)),
  ('birthdate', 8, 'date', (SELECT count(*) - count(birthdate) FROM dim_customers), (SELECT count(DISTINCT birthdate) FROM dim_customers))
) AS t(column_name, ordinal_position, data_type, null_count, distinct_count)
