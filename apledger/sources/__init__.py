"""Reading and writing: landed-feed tables, file scans and the environment catalog."""
