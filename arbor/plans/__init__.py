"""Jobs: loads, reports and audits over the discussion tables."""
