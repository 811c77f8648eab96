WITH RECURSIVE seen AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person FROM raw_customer WHERE person IS NOT NULL
), links AS (
    SELECT DISTINCT a.person AS one, b.person AS other FROM seen a JOIN seen b USING (customer_id)
), reached(person, origin) AS (
    SELECT person, person FROM seen
    UNION SELECT other, origin FROM reached JOIN links ON one = person WHERE origin < other
), members AS (
    SELECT person, min(origin) AS group_id FROM reached GROUP BY person
), sizes AS (
    SELECT group_id, count(DISTINCT person) AS group_size, count(DISTINCT customer_id) AS customer_count
    FROM members JOIN seen USING (person)
    GROUP BY group_id
)
SELECT person AS customer_unique_id, sizes.* FROM members JOIN sizes USING (group_id)
