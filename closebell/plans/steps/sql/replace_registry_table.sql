-- uses: build_registry
SELECT * FROM build_registry WHERE ticker IS NOT NULL
