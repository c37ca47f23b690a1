"""Reading tables and landed feed pages, the partitioned layout, and report export."""
