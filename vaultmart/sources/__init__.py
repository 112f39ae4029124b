"""Where data comes from and goes to: raw feeds, saved API pages, delimited bulk files, the table store."""
