WITH RECURSIVE ends AS (
    SELECT bill_to_customer_no AS a, sell_to_customer_no AS b FROM job_card_versions
    UNION
    SELECT sell_to_customer_no, bill_to_customer_no FROM job_card_versions
), reached AS (
    SELECT DISTINCT a AS customer_no, a AS member FROM ends WHERE trim(a, ' ') <> ''
    UNION
    SELECT customer_no, b FROM reached JOIN ends ON a = member WHERE trim(b, ' ') <> ''
)
SELECT customer_no, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
