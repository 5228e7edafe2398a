-- uses: keyed_roster
SELECT * FROM keyed_roster WHERE loaded_on = (SELECT max(loaded_on) FROM roster)
