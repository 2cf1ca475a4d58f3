SELECT line_id, link, nullif(reverse(regexp_extract(reverse(link), '\d\d-\d{4}')), '') AS month
FROM link_manifest
