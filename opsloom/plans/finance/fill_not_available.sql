SELECT company, account_no, coalesce(search_name, 'Not Available') AS display_name,
       coalesce(income_balance, 'Not Available') AS income_balance,
       if(trim(account_category, ' ') <> '', account_category, 'Not Available') AS account_category,
       if(trim(account_subcategory_descript, ' ') <> '', account_subcategory_descript,
          'Not Available') AS account_subcategory,
       coalesce(account_type, 'Not Available') AS account_type
FROM account_versions
