"""Jobs composed from the operators: staging, warehouse build, quality suite, publish."""
