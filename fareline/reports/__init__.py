"""Reports on the raw tables: dashboard metrics, and customer, driver and location analyses."""
