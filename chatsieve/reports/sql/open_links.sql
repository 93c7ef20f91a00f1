-- Each sender and different receiver to whom their messages get through.
SELECT DISTINCT sender, receiver FROM ${drop_blocked} WHERE sender <> receiver
