SELECT * FROM ${judged_orders} WHERE reject_reason IS NULL
