SELECT *, errors / events AS error_rate FROM ten_minute_windows WHERE errors * 20 > events
