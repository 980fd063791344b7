"""Write web pages to WARC archives and read potentially corrupt archives."""
