WITH swapped AS (FROM changes_of_drive WHERE new_first_day - old_last_day <= 30),
checked AS (
    SELECT swap_id, old_serial, new_serial, swap_day, concat_ws(',',
        if(swap_day IS NULL, 'no_time', NULL),
        if(pod_id IS NULL OR pod_slot_num IS NULL, 'no_place', NULL),
        if(coalesce(old_serial, '') = '' AND coalesce(new_serial, '') = '', 'no_drive', NULL),
        if(coalesce(old_serial, '') = '' AND new_serial <> '' AND EXISTS (
            FROM swapped WHERE swapped.new_serial = new_drive AND coalesce(abs(new_first_day - swap_day), 0) <= 30
        ), 'no_old', NULL),
        if(old_serial <> '' AND coalesce(new_serial, '') = '' AND EXISTS (
            FROM swapped WHERE swapped.old_serial = old_drive AND coalesce(abs(old_last_day - swap_day), 0) <= 30
        ), 'no_new', NULL),
        if(old_serial <> '' AND old_serial = new_serial, 'same_drive', NULL),
        if(old_serial <> '' AND taken.first_day IS NULL, 'unknown_old', NULL),
        if(new_serial <> '' AND fitted.first_day IS NULL, 'unknown_new', NULL),
        if(old_serial <> new_serial AND fitted.last_day <= swap_day AND taken.first_day >= swap_day, 'reversed', NULL),
        if(swap_id > min(swap_id) OVER (PARTITION BY old_serial, new_serial, swap_day), 'repeated', NULL)
    ) AS issues
    FROM tickets
    LEFT JOIN spans AS taken ON taken.serial_number = old_serial
    LEFT JOIN spans AS fitted ON fitted.serial_number = new_serial
)
SELECT * FROM checked WHERE issues <> ''
