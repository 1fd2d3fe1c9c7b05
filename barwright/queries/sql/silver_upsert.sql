SELECT * FROM updated_silver
