-- Each order row with every shift that contains its create time.
SELECT *
FROM (SELECT *, unnest([order_date, order_date - 1]) AS shift_date FROM ${typed_orders})
JOIN shift_data ON created_at >= shift_date + to_hours(start_hour)
               AND created_at < shift_date + to_hours(end_hour + if(end_hour > start_hour, 0, 24))
