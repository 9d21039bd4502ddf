SELECT * FROM changes_of_drive AS change
WHERE NOT EXISTS (
    FROM tickets AS ticket
    WHERE ticket.pod_id = change.pod_id AND ticket.pod_slot_num = change.pod_slot_num
        AND swap_day BETWEEN old_last_day AND new_first_day
)
AND NOT EXISTS (FROM tickets WHERE old_drive = change.old_serial AND new_drive = change.new_serial)
AND NOT EXISTS (FROM tickets WHERE old_drive = change.new_serial AND new_drive = change.old_serial)
