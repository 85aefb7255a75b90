"""Named analyses over a folder of tables, and the end-to-end jobs."""
