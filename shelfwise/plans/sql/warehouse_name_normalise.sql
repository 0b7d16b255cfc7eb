-- needs: name_keys
SELECT raw, name_key FROM name_keys
