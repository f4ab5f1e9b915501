"""Jobs that materialise models: staging written once, dimensions checked
for size before they are broadcast, stored tables replaced by date."""
