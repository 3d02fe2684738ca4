SELECT alert_id, item_text AS item_id, chat_id AS number, concat(title, E'\n\n', message) AS caption,
    'graph_' || item_text || '.png' AS filepath, 'uploads/' AS destination,
    'http://monitor.example/chart.php?from=now-1h&to=now&&itemids[0]=' || item_text
        || '&type=0&profileIdx=web.charts.filter' AS chart_url
FROM named_alerts
