"""Readers and writers: landed tables, feed, pages, side inputs, warehouse and report stores."""
