SELECT line_id, text AS line FROM {{sales_tokens}} WHERE skip IS NULL
