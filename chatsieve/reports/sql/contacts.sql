WITH links AS ${open_links}
SELECT sender AS account, receiver AS contact FROM links INTERSECT SELECT receiver, sender FROM links
