SELECT business_id, category FROM category_elements
