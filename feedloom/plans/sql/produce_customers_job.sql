SELECT * EXCLUDE (violations), 'customers.input' AS topic FROM conform_customers WHERE violations = ''
