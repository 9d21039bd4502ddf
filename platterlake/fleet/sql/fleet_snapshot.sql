SELECT serial_number, max(day) AS last_day,
    first(model ORDER BY day DESC, model DESC) FILTER (model IS NOT NULL) AS model,
    first(datacenter ORDER BY day DESC, datacenter DESC) FILTER (datacenter IS NOT NULL) AS datacenter,
    first(pod_id ORDER BY day DESC, pod_id DESC) FILTER (pod_id IS NOT NULL) AS pod_id,
    first(smart_9_raw ORDER BY day DESC, smart_9_raw DESC) FILTER (smart_9_raw IS NOT NULL) AS power_on_hours
FROM usable
WHERE received_at < TIMESTAMP '2020-01-01 12:00:00' AND day <= DATE '2019-12-31'
GROUP BY serial_number
HAVING last_day >= DATE '2019-12-25' AND NOT bool_or(failed)
