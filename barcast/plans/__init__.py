"""Named jobs over a folder of raw tables, table storage and the end-to-end studies."""
