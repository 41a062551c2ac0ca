SELECT * FROM customer_lifetimes JOIN first_order_covariates USING (customer_id)
