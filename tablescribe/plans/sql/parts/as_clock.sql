-- `whole_sec` as HH:MM:SS.
printf('%02d:%02d:%02d', whole_sec // 3600, whole_sec // 60 % 60, whole_sec % 60)
