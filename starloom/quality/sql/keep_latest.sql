SELECT * EXCLUDE (flag_last) FROM rank_customer_versions WHERE flag_last = 1
