SELECT * FROM clean_bookings WHERE spend_month IS NOT NULL
