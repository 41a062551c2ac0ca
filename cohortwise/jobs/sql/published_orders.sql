SELECT * FROM triaged_orders WHERE outcome = 'published'
