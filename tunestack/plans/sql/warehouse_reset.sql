SELECT * FROM (VALUES ('sale_event', 0), ('item_genre', 0), ('item', 0), ('artist', 0),
  ('genre', 0), ('country', 0), ('item_type', 2), ('subscribers', 0)) AS t(table_name, "rows")
