-- uses: status_per_load
SELECT group_key, name_key, status, any_active
FROM status_per_load
WHERE loaded_on = (SELECT max(loaded_on) FROM roster)
