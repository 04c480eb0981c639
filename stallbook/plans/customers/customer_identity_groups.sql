WITH RECURSIVE people AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person FROM raw_customers WHERE customer_unique_id IS NOT NULL
), links AS (
    SELECT a.person AS here, b.person AS there FROM people a JOIN people b USING (customer_id) WHERE a.person <> b.person
), reach(person, other) AS (
    SELECT person, person FROM people
    UNION
    SELECT person, there FROM reach JOIN links ON other = here
)
SELECT person AS customer_unique_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY person
