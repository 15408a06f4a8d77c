SELECT part_key, part_no, name, revision, item_no AS "Item_No" FROM part_rows
