SELECT min(birthdate) AS oldest_birthdate,
       (2025 - year(min(birthdate)))::BIGINT AS oldest_age,
       max(birthdate) AS youngest_birthdate,
       (2025 - year(max(birthdate)))::BIGINT AS youngest_age
FROM dim_customers
