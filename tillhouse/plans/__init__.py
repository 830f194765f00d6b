"""Query planning and execution diagnostics: table sizes, physical plans and stage timings."""
