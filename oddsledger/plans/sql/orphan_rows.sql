SELECT relation, row_id, key AS missing_key FROM {{foreign_key_uses}} WHERE missing
