SELECT product_code FROM listed
