-- uses: current_job_cards, filter_sources
SELECT * REPLACE (
    if(('customer', company, bill_to_customer_no) IN
           (SELECT registry, company, key_no FROM filter_sources WHERE key_no IS NOT NULL),
       bill_to_customer_no, 'Not Available') AS bill_to_customer_no,
    if(('customer', company, sell_to_customer_no) IN
           (SELECT registry, company, key_no FROM filter_sources WHERE key_no IS NOT NULL),
       sell_to_customer_no, 'Not Available') AS sell_to_customer_no
)
FROM current_job_cards
