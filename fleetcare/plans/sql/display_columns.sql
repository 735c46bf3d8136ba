-- Export-ready columns of each prediction.
SELECT id, 'PR' || lpad(CAST(id AS VARCHAR), CAST(greatest(3, length(CAST(id AS VARCHAR))) AS INTEGER), '0') AS code,
       CAST(floor(confidence * 100 + 0.5) AS INTEGER) AS confidence_pct,
       strftime(created_at AT TIME ZONE 'UTC', '%d %b %Y') AS date_label,
       strftime(created_at AT TIME ZONE 'UTC', '%I:%M %p') AS time_label,
       CASE WHEN created_by IS NULL OR created_by = '' THEN '?'
            ELSE array_to_string(list_transform(list_filter(regexp_split_to_array(created_by, '\s+'), lambda w: w <> '')[1:2], lambda w: upper(w[1])), '') END AS initials
FROM predictions
