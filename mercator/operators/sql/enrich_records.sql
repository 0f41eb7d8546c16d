-- Fact rows with missing descriptions and units filled from the dictionaries.
SELECT f.date, f.year, f.month, f.trade_type, f.province, f.province_code, f.destination, f.destination_iso,
       f.destination_state, f.hs_code, f.hs_chapter, f.hs_heading,
       coalesce(f.chapter, ch.en) AS chapter,
       coalesce(f.heading, hd.en) AS heading,
       coalesce(f.commodity, cm.en) AS commodity,
       f.value, f.quantity,
       coalesce(f.uom, cm.uom) AS uom
FROM trade_fact f
LEFT JOIN chapter_names ch ON ch.hs = f.hs_chapter
LEFT JOIN heading_names hd ON hd.hs_heading = f.hs_heading
LEFT JOIN commodity_names cm ON cm.hs_code = f.hs_code
