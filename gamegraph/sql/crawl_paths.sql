-- Every path from a title to a game, numbered in crawl order.
SELECT row_number() OVER (ORDER BY page.title_rank, page.fetch_id, page.list_pos, player.list_pos,
                                   event.list_pos, stage.list_pos, game.list_pos) AS crawl_pos,
       page.entity_key AS title, page.link AS listed_username, player.link AS tournament_url, game.*
FROM answered_links page
JOIN answered_links player
  ON player.entity = 'player_tournaments' AND player.entity_key = lower(page.link)
JOIN answered_links event ON event.entity = 'tournament' AND event.entity_key = player.link
JOIN answered_links stage ON stage.entity = 'round' AND stage.entity_key = event.link
JOIN answered_games game ON game.group_url = stage.link
WHERE page.title_rank IS NOT NULL
