-- However the loads are split, the stored fact ends up as a full rebuild.
-- uses: build_flat_fact
SELECT * FROM build_flat_fact
