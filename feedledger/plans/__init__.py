"""Named queries over the feed tables; each takes (spark, tables_root)."""
