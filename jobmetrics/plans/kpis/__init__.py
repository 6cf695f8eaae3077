"""The six posting and salary KPIs, available individually or as a combined report."""
