-- Items whose search details reach 10 characters without trailing spaces.
SELECT stock_item_id, stock_item_name FROM stock_items WHERE length(rtrim(search_details, ' ')) >= 10
