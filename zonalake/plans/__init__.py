"""Named end-to-end jobs. Each takes (spark, root) where root is the folder
holding the lake's tables, and returns a DataFrame; jobs that publish files
have a companion `write_*` function taking an output folder."""
