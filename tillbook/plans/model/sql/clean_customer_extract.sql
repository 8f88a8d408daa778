SELECT customer_key AS CustomerKey, extract_row_id AS ExtractRowId,
       nullif(trim(customer_name, ' '), '') AS Customer,
       nullif(trim(buying_group, ' '), '') AS BuyingGroup,
       if(regexp_full_match(trim(credit_limit, ' '), '-?[0-9]{1,16}(\.[0-9]{1,2})?'),
          try_cast(trim(credit_limit, ' ') AS DECIMAL(18,2)), NULL) AS CreditLimit,
       if(regexp_full_match(trim(account_opened, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND trim(account_opened, ' ') >= '0001',
          try_cast(trim(account_opened, ' ') AS DATE), NULL) AS AccountOpened
FROM customer_extract WHERE customer_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_key ORDER BY updated_at DESC NULLS LAST, extract_row_id DESC) = 1
