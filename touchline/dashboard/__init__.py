"""Dashboard datasets: the three main views, saved filters, drill-downs and approximate summaries."""
